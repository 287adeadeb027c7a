"""Exception types that callers may want to handle separately."""


class ValidationError(ValueError):
    """Raised when the tables fail a blocking validation check, which aborts the load."""

    def __init__(self, check: str, n_rows: int, rule: str):
        super().__init__(check, n_rows, rule)
        self.check = check
        self.n_rows = n_rows
        self.rule = rule

    def __str__(self) -> str:
        return f"{self.check}: {self.rule} ({self.n_rows} offending rows)"


class UnknownNameError(ValueError):
    """Raised when a query references an entity or attribute that does not exist in the model."""
