"""Entry point for ``python -m cupel.bank`` and for ``spark-submit``."""

import sys

from cupel.bank.cli import main

if __name__ == "__main__":
    sys.exit(main())
