"""CLI entry point: run ``python -m wastelens`` or pass this file to ``spark-submit``."""

from wastelens.cli import main

if __name__ == "__main__":
    main()
