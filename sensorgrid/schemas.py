"""Column layouts shared by every job.

One long table holds readings of all sensors; results keep the six columns of
the results sink in sink order.
"""

from __future__ import annotations

# The two sensor topics and the envelope key of their payloads.
RADIATION = "radiation"
AIRQUALITY = "airquality"
SENSORS = (RADIATION, AIRQUALITY)

# Payload envelope fields, in the order devices write them.
ENVELOPE_FIELDS = ("deviceID", "latitude", "longitude", "value", "ctime")

# Raw broker messages, as a Kafka source or the message log provides them.
MESSAGE_COLUMNS = ("topic", "partition", "offset", "arrived_at", "msg_key", "value")

# Results sink, in insert order.
RESULT_COLUMNS = ("deviceid", "latitude", "longitude", "ctime", "radiation", "air")
RESULT_KEY = ("deviceid", "latitude", "longitude", "ctime")

# Tumbling window length of the averaging step.
WINDOW_SECONDS = 60
# How long the event-time stream waits for late readings.
WATERMARK_SECONDS = 60
# Neighbourhood radius of interpolation and search.
DEFAULT_RADIUS_KM = 10.0
# Heatmap and survey cell size in degrees.
CELL_DEGREES = 0.1
