"""CLI entry point for `python -m chronomart` and spark-submit."""

from chronomart.cli import main

if __name__ == "__main__":
    main()
