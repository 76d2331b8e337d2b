"""Sales analytics on Spark: clean the sales feeds, store them and report on the quarter."""

from dealtally.model import Period

__all__ = ["Period"]
__version__ = "0.1.0"
