"""DataFrame operators: windows, rankings, joins, ordered folds and sinks."""
