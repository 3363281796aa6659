"""Jobs of (spark, data_dir) -> DataFrame over the portfolio tables, with
reference SQL constants beside them."""
