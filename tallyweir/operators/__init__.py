"""``DataFrame -> DataFrame`` operators, which compose with ``DataFrame.transform``.

Raw records have binary ``record_key`` and ``record_value`` columns, and decoded records have
``key`` and ``value``. Both may include ``sent_at`` and a log position: ``partition_no`` and
``log_offset``, plus ``topic`` or ``side`` when several logs are read together.
"""
