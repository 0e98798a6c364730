"""DataFrame operators: decoding, blocked prefix scans, word counts, event time,
dictionary versions, as-of lookups, alerts, arg-max and quantiles."""
