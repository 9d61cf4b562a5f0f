"""Default parameters of the jobs."""

# The slot a view shows when none is given, and "now" for retention and the slider.
DEFAULT_SLOT = "2024-03-10T08:00:00Z"
DEFAULT_AS_OF = "2024-03-10T12:00:00Z"

# Slot grid, view bounds and retention.
SLOT_MINUTES = 5
MIN_AVAILABLE = 20
MAX_AVAILABLE = 200
RETENTION_HOURS = 3
HISTORY_ZONE = "Asia/Singapore"
EXCLUDED_LOT_TYPES = ("Y",)
