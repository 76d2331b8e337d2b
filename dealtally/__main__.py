"""Entry point for ``python -m dealtally`` and for ``spark-submit``."""

from dealtally.cli import main

if __name__ == "__main__":
    main()
