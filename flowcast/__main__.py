"""CLI entry point. Run ``python -m flowcast``, or pass this file to ``spark-submit``."""

from flowcast.cli import main

if __name__ == "__main__":
    main()
