"""The batch pipelines: the star-schema warehouse and the date-window job."""
