"""Entry point for ``python -m cohortwise`` and ``spark-submit``."""

from cohortwise.cli import main

if __name__ == "__main__":
    main()
