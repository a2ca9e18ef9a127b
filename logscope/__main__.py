"""Entry point for ``python -m logscope`` and ``spark-submit``."""

from logscope.cli import main

if __name__ == "__main__":
    main()
