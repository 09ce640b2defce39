"""Entry point for ``python -m lanewatch`` and ``spark-submit``."""

from lanewatch.cli import main

if __name__ == "__main__":
    main()
