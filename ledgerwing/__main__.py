"""Entry point for ``python -m ledgerwing`` and spark-submit."""

import sys

from ledgerwing.cli import main

if __name__ == "__main__":
    sys.exit(main())
