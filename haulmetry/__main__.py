"""CLI entry point for ``python -m haulmetry`` and spark-submit."""

from haulmetry.cli import main

if __name__ == "__main__":
    main()
