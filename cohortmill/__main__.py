"""Entry point for ``python -m cohortmill`` and ``spark-submit``."""

import sys

from cohortmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
