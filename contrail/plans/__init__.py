"""Model plans: formula encoding, training, persistence, scoring and the
six target/classifier presets."""
