"""Jobs: each module holds job functions over DataFrames and runners over a table root."""
