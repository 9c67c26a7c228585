"""Column names, fixed column orders and defaults shared across the package."""

LABEL = "is_attributed"

# Labelled click files bind these eight columns by position.
LABELLED_COLUMNS = [
    "ip", "app", "device", "os", "channel", "click_time", "attributed_time", "is_attributed",
]

# Unlabelled (scoring) click files bind these seven columns by position.
UNLABELLED_COLUMNS = ["click_id", "ip", "app", "device", "os", "channel", "click_time"]

# Live feed records.
FEED_COLUMNS = [
    "feed_offset", "received_at", "click_id", "ip", "app", "device", "os", "channel", "click_time",
]

RAW_IDS = ["app", "device", "os", "channel"]

# The fixed order of the 14 final model features (the model's vector order).
FINAL_FEATURES = [
    "app", "device", "os", "channel",
    "hour", "dow", "doy",
    "ip_clicks", "app_clicks", "os_clicks", "device_clicks",
    "app_device_comb_clicks", "ip_app_comb_clicks", "app_os_comb_clicks",
]

FINAL_COUNTS = FINAL_FEATURES[7:]

# The 12 exploratory features, in order.
EXPLORATORY_FEATURES = [
    "app", "device", "os", "channel",
    "day", "hour", "minute", "second",
    "ip_clickcount", "ip_tcount", "ip_app_count", "ip_app_os_count",
]

# Scoring input columns that must be present for a click to be featurised.
SCORING_REQUIRED = ["ip", "app", "device", "os", "channel", "click_time"]
TRAINING_REQUIRED = ["ip", "app", "device", "os", "channel", "click_time", "is_attributed"]

# Seeds used by the notebook experiments and by the production training job.
EXPERIMENT_SEED = 27
TRAINING_SEED = 1
TEST_FRACTION = 0.25

VECTOR_COLUMN = "feature_vector"
PREDICTION = "prediction"
