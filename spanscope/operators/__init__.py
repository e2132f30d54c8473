"""DataFrame -> DataFrame operators; each serves batch and streaming input alike."""
