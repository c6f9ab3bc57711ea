"""DataFrame-to-DataFrame operators; they serve batch reads and streams alike."""
