{coherence}
