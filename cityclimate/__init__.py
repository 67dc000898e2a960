"""Daily city weather on Spark: from raw station files to rollups, rankings and forecasts."""

from cityclimate.config import Settings
from cityclimate.errors import InvalidInput, MissingInput
from cityclimate.session import build_session

__all__ = ["InvalidInput", "MissingInput", "Settings", "build_session"]
