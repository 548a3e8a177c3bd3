"""DataFrame-to-DataFrame operators of the chat warehouse."""
