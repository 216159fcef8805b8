"""DataFrame -> DataFrame building blocks: model, gates, joins, reports and plans."""
