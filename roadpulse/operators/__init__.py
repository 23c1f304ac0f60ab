"""DataFrame-to-DataFrame building blocks of the load and the views."""
