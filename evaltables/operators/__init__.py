"""DataFrame -> DataFrame operators over staged results, results tables and raw judge scores."""
