"""Entry point for ``python -m stowline``."""

from stowline.cli import main

if __name__ == "__main__":
    main()
