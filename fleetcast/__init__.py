"""Monthly energy forecasts for a fleet of heat pumps, computed on Apache Spark."""

from fleetcast.session import create_session
from fleetcast.settings import Horizon, SeriesSettings, TreeSettings

__all__ = ["Horizon", "SeriesSettings", "TreeSettings", "create_session"]
