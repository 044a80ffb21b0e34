"""Schemas of the site's entities, as Spark DDL strings."""

EVENT_TYPES = ("created", "like", "commented", "add_tags", "remove_tags")

EVENT_FIELDS = ("user_id", "video_id", "event", "timestamp", "tags", "comment")
EVENT = "user_id BIGINT, video_id BIGINT, event STRING, timestamp BIGINT, tags ARRAY<STRING>, comment STRING"
# A log row with non-null ``events`` is an envelope: only its children count as events.
ACTIVITY_LOG = f"{EVENT}, events ARRAY<STRUCT<{EVENT}>>, landed_at TIMESTAMP_NTZ"

# Attributes tracked with SCD Type 2 history in the user dimension.
USER_ATTRIBUTES = ("fname", "lname", "email", "country")
USER_FIELDS = ("id", *USER_ATTRIBUTES, "subscription", "categories")
USER = (
    "id BIGINT, fname STRING, lname STRING, email STRING, country STRING, "
    "subscription STRING, categories STRING"
)
USER_CHANGE = f"seq BIGINT, {USER}, timestamp BIGINT, load_no INT"

VIDEO_FIELDS = ("id", "name", "url", "creation_timestamp", "creator_id", "private")
VIDEO = "id BIGINT, name STRING, url STRING, creation_timestamp STRING, creator_id STRING, private BIGINT"

DIM_USER = (
    "user_key STRING, id BIGINT, fname STRING, lname STRING, email STRING, country STRING, "
    "is_active BOOLEAN, effective_start TIMESTAMP_NTZ, effective_end TIMESTAMP_NTZ"
)
DIM_VIDEO = (
    "id BIGINT, name STRING, url STRING, creation_timestamp TIMESTAMP_NTZ, "
    "creator_id BIGINT, creator_key STRING, private BIGINT"
)

# One line of a source file, with the number of the scheduled load that delivered it.
RECORDED_LINE = "file_name STRING, line_no BIGINT, line STRING, load_no INT"
