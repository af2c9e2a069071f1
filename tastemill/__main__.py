"""Entry point for ``python -m tastemill`` and for ``spark-submit``."""

from tastemill.cli import main

if __name__ == "__main__":
    main()
