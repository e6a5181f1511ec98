"""Entry point for ``python -m countroom`` and for ``spark-submit``."""

from countroom.cli import main

if __name__ == "__main__":
    main()
