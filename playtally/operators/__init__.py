"""DataFrame transformations that make up the nightly job."""
