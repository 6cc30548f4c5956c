"""CLI entry point for `python -m latentframe` and `spark-submit`."""

from latentframe.cli import main

if __name__ == "__main__":
    main()
