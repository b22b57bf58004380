"""Entry point for `python -m funnelspark` and for `spark-submit`."""

import sys

from funnelspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
