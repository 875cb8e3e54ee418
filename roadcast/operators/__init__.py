"""DataFrame-to-DataFrame transforms; each works on batch and streaming inputs alike."""
