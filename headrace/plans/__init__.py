"""Table specifications, their configuration, and the loaders that execute them."""
