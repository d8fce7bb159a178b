"""DataFrame operators of the page-view job, each usable in batch and in micro-batches."""
