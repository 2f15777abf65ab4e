"""How jobs meet the cluster: sessions, shared storage, size-checked joins and Python tasks."""
