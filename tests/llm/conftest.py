"""Python workers import the library from this checkout."""

import os
from pathlib import Path

os.environ["PYTHONPATH"] = f"{Path(__file__).parents[2]}:{os.environ.get('PYTHONPATH', '')}"
