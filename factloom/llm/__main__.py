"""Run a corpus job from the command line: `python -m factloom.llm --help`."""

from factloom.cli import main
from factloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
