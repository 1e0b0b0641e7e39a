"""Jobs that read from and write to storage, and the pipeline that orchestrates them."""
