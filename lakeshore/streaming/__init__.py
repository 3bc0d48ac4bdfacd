"""Stream sources, event-time windows, keyed state and checkpointed sinks."""
