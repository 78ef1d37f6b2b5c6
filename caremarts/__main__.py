"""Entry point for ``python -m caremarts`` and ``spark-submit``."""

from caremarts.cli import main

if __name__ == "__main__":
    main()
