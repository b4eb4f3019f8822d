"""Entry point for ``python -m pricebook`` and ``spark-submit``."""

import sys

from pricebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
