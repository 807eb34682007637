"""Default thresholds and window sizes for the sensor fleet. These can be overridden per job."""

HIGH_TEMPERATURE = 30.0
FREEZING_TEMPERATURE = 0.0
SENSOR_PREFIX = "sensor_1"
ALERT_INTERVAL_MS = 120_000

WINDOW_MS = 5_000
WINDOW_SLIDE_MS = 3_000
PROBE_WINDOW_MS = 2_000
PROBE_SLIDE_MS = 2_000
PROBE_SESSION_GAP_MS = 500
SENSOR_SESSION_GAP_MS = 10_000

COUNT_GROUP_SIZE = 5
COUNT_WINDOW_SIZE = 10
COUNT_WINDOW_SLIDE = 2
