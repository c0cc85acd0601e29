"""Entry point for ``python -m quotevane`` and ``spark-submit``."""

from quotevane.cli import main

if __name__ == "__main__":
    main()
