"""HTTP backends through an injected transport: no server, no socket."""

from docmill.backends import http


def test_chat_backends_capture_errors_per_prompt(monkeypatch):
    sent = []

    def fake_post(url, body, headers=None, timeout=120.0):
        sent.append((url, body, headers))
        content = body["messages"][0]["content"]
        if "boom" in content:
            raise OSError("connection refused")
        if url.endswith("/api/chat"):
            return {"message": {"content": '{"question": "q", "answer": "a"}'}}
        return {"choices": [{"message": {"content": "reply"}}]}

    monkeypatch.setattr(http, "_post", fake_post)
    monkeypatch.setenv("TEST_MODEL_KEY", "made-up-key")  # made up for the test
    local = http.OllamaChat(model="m", url="http://model.invalid:11434").complete(["hi", "boom"])
    assert local[0] == ('{"question": "q", "answer": "a"}', None)
    assert local[1][0] is None and "connection refused" in local[1][1]
    assert sent[0][1]["format"] == "json" and sent[0][1]["options"] == {"temperature": 0}
    hosted = http.OpenAIChat(model="m", base_url="http://api.invalid/v1", key_env="TEST_MODEL_KEY").complete(["hi"])
    assert hosted == [("reply", None)]
    assert sent[-1][2]["Authorization"] == "Bearer made-up-key" and sent[-1][1]["temperature"] == 0


def test_embedding_backend(monkeypatch):
    monkeypatch.setattr(http, "_post", lambda url, body, headers=None, timeout=120.0: {"embedding": [0.5, 0.25]})
    assert http.OllamaEmbedding(url="http://model.invalid").embed(["line\n"]) == [([0.5, 0.25], None)]
