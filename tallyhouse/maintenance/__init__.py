"""Jobs for incremental table updates, compaction and historical reporting."""
