"""Writers for the archive, summary views, topic, quarantine and point store.

Every writer is replay-safe: views and one-off outputs are replaced
(overwrite), per-batch outputs of streaming jobs go to a ``batch_id``
partition written with dynamic partition overwrite, so a replayed batch
replaces its own rows instead of adding them again, and messages carry an id,
so that none is published twice.
"""

from stratus.sinks.writers import (
    ACCEPTED,
    PointStore,
    TopicTarget,
    path_exists,
    publish_messages,
    read_back,
    send_lines,
    write_batch_partition,
    write_lines,
    write_view,
)

__all__ = [
    "ACCEPTED", "PointStore", "TopicTarget", "path_exists", "publish_messages", "read_back", "send_lines",
    "write_batch_partition", "write_lines", "write_view",
]
