"""Entry point for `python -m tripstrata`; can also be passed to `spark-submit`."""

from tripstrata.cli import main

if __name__ == "__main__":
    main()
