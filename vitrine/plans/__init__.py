"""Ready-to-run jobs: load a catalogue from a folder and run one operator."""
