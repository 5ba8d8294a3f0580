"""Thin HTTP clients for a local Ollama server and an OpenAI-compatible API.

Only the standard library is used.  Credentials are read from the executor's
environment, never shipped with the job.
"""

from __future__ import annotations

import json
import os
import urllib.request


def _post(url: str, body: dict, headers: dict | None = None, timeout: float = 120.0) -> dict:
    req = urllib.request.Request(
        url,
        data=json.dumps(body).encode("utf-8"),
        headers={"Content-Type": "application/json", **(headers or {})},
        method="POST",
    )
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


class OllamaChat:
    """Chat with a model served by Ollama, JSON mode, temperature 0."""

    def __init__(self, model: str = "llama3.1", url: str = "http://localhost:11434", json_mode: bool = True):
        self.model, self.url, self.json_mode = model, url.rstrip("/"), json_mode

    def complete(self, prompts: list[str]) -> list[tuple[str | None, str | None]]:
        out = []
        for prompt in prompts:
            body = {
                "model": self.model,
                "messages": [{"role": "user", "content": prompt}],
                "stream": False,
                "options": {"temperature": 0},
            }
            if self.json_mode:
                body["format"] = "json"
            try:
                out.append((_post(f"{self.url}/api/chat", body)["message"]["content"], None))
            except Exception as exc:  # one failed call becomes one error row
                out.append((None, f"{type(exc).__name__}: {exc}"))
        return out


class OpenAIChat:
    """Chat completions from an OpenAI-compatible endpoint, temperature 0."""

    def __init__(self, model: str, base_url: str = "https://api.openai.com/v1", key_env: str = "OPENAI_API_KEY"):
        self.model, self.base_url, self.key_env = model, base_url.rstrip("/"), key_env

    def complete(self, prompts: list[str]) -> list[tuple[str | None, str | None]]:
        headers = {"Authorization": f"Bearer {os.environ.get(self.key_env, '')}"}
        out = []
        for prompt in prompts:
            body = {"model": self.model, "temperature": 0, "messages": [{"role": "user", "content": prompt}]}
            try:
                reply = _post(f"{self.base_url}/chat/completions", body, headers)
                out.append((reply["choices"][0]["message"]["content"], None))
            except Exception as exc:  # one failed call becomes one error row
                out.append((None, f"{type(exc).__name__}: {exc}"))
        return out


class OllamaEmbedding:
    """Embeddings from an Ollama server."""

    def __init__(self, model: str = "llama3", url: str = "http://localhost:11434"):
        self.model, self.url = model, url.rstrip("/")

    def embed(self, texts: list[str]) -> list[tuple[list[float] | None, str | None]]:
        out = []
        for text in texts:
            try:
                out.append((_post(f"{self.url}/api/embeddings", {"model": self.model, "prompt": text})["embedding"], None))
            except Exception as exc:  # one failed call becomes one error row
                out.append((None, f"{type(exc).__name__}: {exc}"))
        return out
