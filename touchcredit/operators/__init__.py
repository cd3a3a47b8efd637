"""DataFrame -> DataFrame steps of the attribution workload."""
