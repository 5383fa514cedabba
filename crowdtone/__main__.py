"""CLI entry point for `python -m crowdtone` and spark-submit."""

from crowdtone.cli import main

if __name__ == "__main__":
    main()
