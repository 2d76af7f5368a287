"""Command-line interface: `python -m shoptrail.llm <query> <source> [options]`."""

from shoptrail.cli import main
from shoptrail.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs=QUERIES)
