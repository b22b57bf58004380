"""Entry point for running corpus queries with `python -m funnelspark.llm`."""

import sys

from funnelspark.cli import main
from funnelspark.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
