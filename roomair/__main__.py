"""Entry point for ``python -m roomair`` and ``spark-submit``."""

from roomair.cli import main

if __name__ == "__main__":
    main()
