"""Storage for the published warehouse and for scratch tables in the cluster's shared folder."""
