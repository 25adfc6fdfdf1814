"""Entry point for ``python -m seatwise`` and ``spark-submit``."""

from seatwise.cli import main

if __name__ == "__main__":
    main()
