"""Entry point for ``python -m cityclimate`` and ``spark-submit``."""

import sys

from cityclimate.cli import main

if __name__ == "__main__":
    sys.exit(main())
