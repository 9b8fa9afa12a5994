"""DataFrame -> DataFrame operators over the rate store and the forecast log."""
