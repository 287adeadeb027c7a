"""Model-agnostic DataFrame operators. Each stays correct and parallel under key skew."""
