"""Entry point for ``python -m tallyweir``."""

from tallyweir.cli import main

if __name__ == "__main__":
    main()
