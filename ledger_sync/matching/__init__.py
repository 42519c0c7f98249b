"""Record linkage and entity resolution for documents and parties that share no merge key."""
