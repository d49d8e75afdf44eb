"""Extract scans, table specs, file-order ids and typed loaders."""
