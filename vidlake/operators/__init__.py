"""DataFrame transforms shared by the batch jobs, streams and reports."""
